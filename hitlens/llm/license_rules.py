"""Signature rules of licence texts.

One rule per line: kind, label, keyword, pattern. Patterns apply to the lower-case words of a
text with single spaces between them, so "Version 2.0" reads "version 2 0". Every match
holds the keyword, at the start of a word; it is looked up first. Kinds, from the surest to the weakest: ``tag``
(machine-readable identifiers and addresses), ``title`` (a licence's full name), ``terms``
(sentences of the licence's own text) and ``hint`` (wording that many licences share).
"""

from __future__ import annotations

CONFIDENCE = {"tag": 1.0, "title": 0.9, "terms": 0.8, "hint": 0.5}

#: Phrases that every scan reports wherever they stand: phrase and label.
BASE_PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

HAND_WRITTEN = """
title|apache-2.0|apache|apache (?:software )?licen[sc]e(?: version)? 2(?: 0)?
title|apache-1.1|apache|apache (?:software )?licen[sc]e(?: version)? 1 1
title|apache|apache|apache (?:software )?licen[sc]e
tag|apache-2.0|www apache org|www apache org licenses license 2 0
terms|apache-2.0|perpetual|perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent) license
terms|apache-2.0|distributed on an|distributed on an as is basis without warranties or conditions of any kind
title|mit|mit licen|(?:the )?mit licen[sc]e
title|mit|expat|expat licen[sc]e
tag|mit|opensource|opensource org licenses mit
terms|mit|free of charge|permission is hereby granted free of charge to any person obtaining a copy
terms|mit|substantial|(?:the )?above copyright notice and this permission notice shall be included in all copies or substantial portions
terms|mit|sublicense|use copy modify merge publish distribute sublicense and or sell copies
title|mit-0|mit no attribution|mit no attribution
title|x11|x11|x11 licen[sc]e
title|isc|isc licen|isc licen[sc]e
terms|isc|with or without fee|permission to use copy modify and or distribute this software for any purpose with or without fee
title|bsd-4-clause|bsd|(?:4 clause|original) bsd licen[sc]e
title|bsd-3-clause|bsd|(?:3 clause|new|revised|modified) bsd licen[sc]e
title|bsd-3-clause|bsd|bsd 3 clause(?: licen[sc]e)?
title|bsd-2-clause|bsd|(?:2 clause|simplified|freebsd) bsd licen[sc]e
title|bsd-2-clause|2 clause licen|2 clause licen[sc]e
title|bsd-2-clause|freebsd|freebsd licen[sc]e
title|bsd-2-clause|bsd|bsd 2 clause(?: licen[sc]e)?
title|bsd|bsd|bsd(?: style)? licen[sc]e
title|0bsd|bsd|(?:zero clause|0) bsd(?: licen[sc]e)?
title|0bsd|0bsd|0bsd(?: licen[sc]e)?
terms|bsd|redistribution|redistribution and use in source and binary forms with or without modification are permitted
terms|bsd-3-clause|endorse|may be used to endorse or promote products derived from this software
terms|bsd-4-clause|advertising|all advertising materials mentioning features or use of this software
title|gpl-3.0|general public|(?:gnu )?general public licen[sc]e(?: as published by the free software foundation either)? v(?:ersion )?3(?: 0)?
title|gpl-2.0|general public|(?:gnu )?general public licen[sc]e(?: as published by the free software foundation either)? v(?:ersion )?2(?: 0)?
title|gpl-1.0|general public|(?:gnu )?general public licen[sc]e version 1(?: 0)?
title|gpl|general public|gnu general public licen[sc]e
title|gpl-3.0|gpl|gpl ?v?(?:ersion )?3(?: 0)?
title|gpl-2.0|gpl|gpl ?v?(?:ersion )?2(?: 0)?
tag|gpl|www gnu org|www gnu org (?:licenses|copyleft) gpl
title|lgpl-3.0|general public|(?:gnu )?lesser general public licen[sc]e v(?:ersion )?3(?: 0)?
title|lgpl-2.1|general public|(?:gnu )?lesser general public licen[sc]e v(?:ersion )?2 1
title|lgpl-2.0|general public|(?:gnu )?library general public licen[sc]e(?: v(?:ersion )?2(?: 0)?)?
title|lgpl|general public|(?:gnu )?lesser general public licen[sc]e
title|lgpl|lgpl|lgpl(?: ?v?[23](?: [01])?)?
tag|lgpl|www gnu org|www gnu org (?:licenses|copyleft) lgpl
title|agpl-3.0|general public|(?:gnu )?affero general public licen[sc]e(?: v(?:ersion )?3(?: 0)?)?
title|agpl-3.0|agpl|agpl(?: ?v?3(?: 0)?)?
tag|agpl-3.0|www gnu org|www gnu org licenses agpl
terms|gpl|redistribute it and or modify|you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
terms|gpl|copyleft|this is a copyleft licen[sc]e
title|gfdl|documentation|gnu free documentation licen[sc]e(?: version 1 [123])?
tag|gfdl|www gnu org|www gnu org (?:licenses|copyleft) fdl
title|mpl-2.0|mozilla|mozilla public licen[sc]e(?: v(?:ersion)?)? ?2 0
title|mpl-1.1|mozilla|mozilla public licen[sc]e(?: v(?:ersion)?)? ?1 1
title|mpl|mozilla|mozilla public licen[sc]e
title|mpl|mpl|mpl ?v?(?:1 1|2 0)
tag|mpl-2.0|mozilla org|(?:www )?mozilla org mpl(?: 2 0)?
title|epl-2.0|eclipse|eclipse public licen[sc]e(?: v(?:ersion)?)? ?2 0
title|epl-1.0|eclipse|eclipse public licen[sc]e(?: v(?:ersion)?)? ?1 0
title|epl|eclipse|eclipse public licen[sc]e
title|edl-1.0|eclipse|eclipse distribution licen[sc]e(?: v(?:ersion)? ?1 0)?
title|cddl-1.1|common development|common development and distribution licen[sc]e(?: cddl)? version 1 1
title|cddl-1.0|common development|common development and distribution licen[sc]e(?: cddl)?(?: version 1 0)?
title|cpl-1.0|common public|common public licen[sc]e(?: version 1 0)?
title|ipl-1.0|ibm public|ibm public licen[sc]e(?: version 1 0)?
title|artistic-2.0|artistic licen|artistic licen[sc]e(?: version)? 2 0
title|artistic|artistic licen|artistic licen[sc]e
title|perl|same terms as perl|same terms as perl(?: itself)?
title|python-2.0|python|python software foundation licen[sc]e(?: version 2)?
title|php-3.0|php|php licen[sc]e(?: version 3 0[01]?)?
title|ruby|ruby licen|ruby licen[sc]e
title|zlib|zlib|zlib(?: libpng)? licen[sc]e
terms|zlib|misrepresented|the origin of this software must not be misrepresented
title|libpng|libpng|libpng licen[sc]e
title|bsl-1.0|boost|boost software licen[sc]e(?: version 1 0)?
title|unlicense|unlicense|(?:the )?unlicense
terms|unlicense|unencumbered|this is free and unencumbered software released into the public domain
title|wtfpl|public licen|do what the (?:fuck|f k) you want to public licen[sc]e
title|beerware|beer|beer ?ware licen[sc]e
title|openssl|openssl|openssl licen[sc]e
title|ofl-1.1|open font|(?:sil )?open font licen[sc]e(?: version 1 1)?
title|eupl-1.2|european union public|european union public licen[sc]e(?: v(?:ersion)? ?1 2)?
title|cecill|cecill|cecill(?: free software licen[sc]e| [abc]| v ?2(?: 1)?)?
title|ms-pl|microsoft public|microsoft public licen[sc]e
title|ms-rl|microsoft reciprocal|microsoft reciprocal licen[sc]e
title|osl-3.0|open software license|open software license(?: v(?:ersion)? ?3 0)?
title|afl-3.0|academic free|academic free licen[sc]e(?: v(?:ersion)? ?3 0)?
title|upl-1.0|universal permissive|universal permissive licen[sc]e(?: v(?:ersion)? ?1 0)?
title|ncsa|illinois|university of illinois ncsa open source licen[sc]e
title|postgresql|postgresql|postgresql licen[sc]e
title|curl|curl licen|curl licen[sc]e
title|vim|vim licen|vim licen[sc]e
title|w3c|w3c|w3c software (?:notice and )?licen[sc]e
title|unicode|unicode|unicode (?:terms of use|licen[sc]e(?: v3)?)
title|json|json licen|json licen[sc]e
terms|json|good not evil|shall be used for good not evil
title|sspl-1.0|server side public|server side public licen[sc]e(?: v(?:ersion)? ?1)?
title|busl-1.1|business source|business source licen[sc]e(?: 1 1)?
title|elastic-2.0|elastic licen|elastic licen[sc]e(?: 2 0)?
title|commons-clause|commons clause|commons clause(?: license condition v1 0)?
title|openrail|openrail|openrail(?: m)?(?: licen[sc]e)?
title|llama|llama|llama [234](?: [123])? community licen[sc]e
title|cc0-1.0|cc0|cc0(?: 1 0)?(?: universal)?
title|cc-by-nc-nd|cc by|cc by nc nd(?: [1-4] [05])?
title|cc-by-nc-sa|cc by|cc by nc sa(?: [1-4] [05])?
title|cc-by-nc|cc by|cc by nc(?: [1-4] [05])?
title|cc-by-nd|cc by|cc by nd(?: [1-4] [05])?
title|cc-by-sa|cc by|cc by sa(?: [1-4] [05])?
title|cc-by|cc by|cc by(?: [1-4] [05])?
title|cc-by-nc-nd|creative commons|creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
title|cc-by-nc-sa|creative commons|creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
title|cc-by-nc|creative commons|creative commons attribution non ?commercial(?: [1-4] [05])?
title|cc-by-nd|creative commons|creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
title|cc-by-sa|creative commons|creative commons attribution share ?alike(?: [1-4] [05])?
title|cc-by|creative commons|creative commons attribution(?: [1-4] [05])?
title|creative-commons|creative commons|creative commons(?: licen[sc]e)?
tag|cc-by-sa|creativecommons|creativecommons org licenses by sa [1-4] [05]
tag|cc-by-nc-sa|creativecommons|creativecommons org licenses by nc sa [1-4] [05]
tag|cc-by-nc-nd|creativecommons|creativecommons org licenses by nc nd [1-4] [05]
tag|cc-by-nc|creativecommons|creativecommons org licenses by nc [1-4] [05]
tag|cc-by-nd|creativecommons|creativecommons org licenses by nd [1-4] [05]
tag|cc-by|creativecommons|creativecommons org licenses by [1-4] [05]
tag|cc0-1.0|creativecommons|creativecommons org publicdomain zero 1 0
title|odbl-1.0|open database|open database licen[sc]e(?: odbl)?(?: v ?1 0)?
title|odc-by-1.0|open data commons|open data commons attribution licen[sc]e
title|pddl-1.0|public domain dedication|public domain dedication and licen[sc]e
title|ogl-uk-3.0|open government|open government licen[sc]e(?: v(?:ersion)? ?[123](?: 0)?)?
title|etalab-2.0|licence ouverte|licence ouverte(?: open licence)?(?: version 2 0)?
title|gutenberg|gutenberg|project gutenberg licen[sc]e
title|public-domain|public domain|(?:dedicated to|released into|in|placed in) the public domain
title|public-domain|gemeinfrei|gemeinfrei
title|public-domain|domaine public|dans le domaine public
title|public-domain|dominio|dominio p.blico
hint|reserved|rights reserved|(?:some|all) rights reserved
hint|reserved|alle rechte|alle rechte vorbehalten
hint|reserved|tous droits|tous droits réservés
hint|reserved|todos los derechos|todos los derechos reservados
hint|copyright|copyright|copyright (?:c |© )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])?
hint|copyright|©|© ?(?:19|20)[0-9][0-9]
hint|proprietary|proprietary|(?:confidential and proprietary|proprietary and confidential)
hint|proprietary|without the prior|may (?:not )?be reproduced [^ ]+(?: [^ ]+){0,12} without the prior written permission
hint|proprietary|redistributed|may not be (?:published broadcast rewritten or |copied or )?redistributed
hint|proprietary|unauthori|unauthori[sz]ed (?:copying|reproduction|use|distribution)(?: [^ ]+){0,6} (?:is )?(?:strictly )?prohibited
hint|proprietary|end user|end user licen[sc]e agreement
hint|non-commercial|for non|for non ?commercial (?:use|purposes)(?: only)?
hint|non-commercial|for personal use|for personal use only
hint|research-only|for research|for research (?:use|purposes) only
hint|no-warranty|warranty|without (?:any )?warranty of any kind(?: express or implied)?
hint|no-warranty|merchantability|warranties of merchantability fitness for a particular purpose
hint|bsd-2-clause|simplified licen|simplified licen[sc]e
hint|license-notice|licensed under|licensed under(?: the)?(?: terms of)?
hint|license-notice|released under|released under(?: the)?
hint|license-notice|see the licen|see the licen[sc]e for the specific language governing permissions
hint|license-notice|license file|see (?:the )?(?:accompanying )?license file
hint|license-notice|copy of the licen|you may obtain a copy of the licen[sc]e at
""".strip()

#: Short identifiers of the public SPDX list that source files carry in a tag.
SPDX_IDS = """0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-1.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause
BSL-1.0 BUSL-1.1 CC0-1.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC-BY-NC-4.0 CC-BY-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0
CDDL-1.0 CDDL-1.1 CPL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 LPPL-1.3c
MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL NCSA ODbL-1.0 OFL-1.1 OSL-3.0 OpenSSL PDDL-1.0 PHP-3.01 PostgreSQL Python-2.0 Ruby
SSPL-1.0 UPL-1.0 Unlicense W3C WTFPL X11 Zlib""".split()


def signature_rules() -> list[tuple[str, str, str, str]]:
    """All rules in order of priority: the base phrases' patterns are not among them."""
    written = [tuple(line.split("|", 3)) for line in HAND_WRITTEN.split("\n")]
    tags = [("tag", i.lower(), "spdx", f"spdx license identifier {' '.join(i.lower().replace('.', '-').split('-'))}(?: only| or later)?")
            for i in sorted(SPDX_IDS, key=len, reverse=True)]
    return sorted(tags + written, key=lambda rule: -CONFIDENCE[rule[0]])

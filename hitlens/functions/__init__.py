"""Column-expression helpers: text blanks, local time buckets, wildcards, channel rules, ids and addresses."""

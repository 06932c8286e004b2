"""Reading stored tables and raw hits; idempotent table, message and export writers."""

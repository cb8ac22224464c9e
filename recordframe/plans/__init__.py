"""The census jobs and the ready-to-run queries built from them."""

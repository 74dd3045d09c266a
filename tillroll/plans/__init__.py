"""The jobs' logic: staging, star schema, reports, audits, estimates and the full rebuild."""

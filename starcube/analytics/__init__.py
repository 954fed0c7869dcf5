"""Reports, audits and models over a star schema."""

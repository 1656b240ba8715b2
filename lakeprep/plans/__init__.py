"""The shop's plans: table recipes, the wide table, reports, audits and models."""

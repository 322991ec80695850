"""Column expressions: periods and days, value rendering, UIDs, cron rules, document contracts."""

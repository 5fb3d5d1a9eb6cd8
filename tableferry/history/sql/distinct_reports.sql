SELECT DISTINCT * FROM sync_reports

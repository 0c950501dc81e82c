-- uses: kpi_backfill_by_day
SELECT date, servedimsi, vol_4g, vol_5g FROM kpi_backfill_by_day WHERE servedimsi IS NOT NULL

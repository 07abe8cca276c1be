"""Named tables and jobs: cleaned (silver) and KPI (gold) tables, forecasts,
insights, quality gates and the layered refresh pipelines."""

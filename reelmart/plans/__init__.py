"""Multi-step jobs, runnable jobs over a folder of tables, SQL entry points and reference SQL."""

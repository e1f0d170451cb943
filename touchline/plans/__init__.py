"""Query plans: the season reports, team and division statistics, data
quality jobs, odds analysis, approximate summaries, graph rankings,
models, and batch jobs over the live feeds."""

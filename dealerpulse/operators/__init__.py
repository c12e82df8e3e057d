"""DataFrame operators: KPIs, benchmarks, summaries, profiles, briefs, visits and rules."""

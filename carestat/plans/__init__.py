"""Query plans: cleaning, business reports, dashboards, exports and jobs."""

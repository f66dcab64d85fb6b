"""DataFrame steps: cleaning, matching, silver, RFV, quality, reports, merge."""

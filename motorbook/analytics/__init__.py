"""Reports on claims, finance, the portfolio, driving and customers."""

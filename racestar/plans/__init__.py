"""Race-results plans composed from the generic operators: the bronze, silver and gold
stages, the analytical views and reports, audits, and the per-query entry functions."""

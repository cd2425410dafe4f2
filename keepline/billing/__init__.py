"""Usage billing: the monthly billing run, reconciliation, receivables and best-fit plans."""

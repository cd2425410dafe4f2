"""Apply business events to the customer tables: usage, invoices, tickets, readings, sign-ups and churn."""

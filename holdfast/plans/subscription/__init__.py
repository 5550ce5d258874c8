"""Plans for the subscription business, where customers pay a monthly fee and churn is recorded explicitly."""

"""Business reports on campaigns, merchants and installment plans."""

"""Account attack detection based on failed logins."""

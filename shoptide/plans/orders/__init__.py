"""Order payment status and timeout detection."""

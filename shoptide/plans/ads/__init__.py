"""Ad click analytics: click metrics, attribution and fraud detection."""

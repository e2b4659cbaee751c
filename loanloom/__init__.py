"""Consumer-credit analytics on PySpark: from raw deliveries to marts, reports and risk models."""

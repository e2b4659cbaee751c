"""Statistical models for default risk, take-up and client segmentation."""

"""Rule-based detection of fraud, abuse and billing errors."""

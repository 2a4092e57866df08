"""Detect and redact PII: email addresses, IP addresses, payment card numbers and phone numbers."""

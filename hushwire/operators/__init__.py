"""Operators: decoding, rule state, blocking, masking, publishing and audits."""

"""Audits and statistics over cases, dockets, parties and judges."""

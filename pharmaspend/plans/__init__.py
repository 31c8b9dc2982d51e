"""Runnable jobs and business pages composed from the operators."""

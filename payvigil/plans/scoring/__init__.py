"""Batch jobs that compute windows, profiles and scores from the payment history."""

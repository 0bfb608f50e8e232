"""Readers for the job inputs and writers for scored documents."""

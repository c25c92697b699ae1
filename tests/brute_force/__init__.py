"""Brute-force reference implementations of the jobs, in pure Python with standard library parsers.

They share no code with the package under test. Each takes ``Tables`` and returns dicts containing
at least the job's output columns.
"""

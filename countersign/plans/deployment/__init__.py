"""Resumable deployment of numbered release files to a fleet of targets.

A release file is a batch of rows in a ``version-X.Y.Z`` folder. Each target stores the prefix of
its last executed file as a cursor, and a ledger stores one cursor per version. Versions and
prefixes are lowercased for comparison.
"""

"""Typed reads of the sales exports and the nightly load job."""

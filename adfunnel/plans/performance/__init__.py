"""Spend and performance reports for advertisers, campaigns, publishers and channels."""

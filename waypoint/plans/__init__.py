"""The attribution project's layers: staging, activity, identity, attribution, marts."""

"""Legacy metrics, as published before the report was corrected.

Customers still have the old numbers. These jobs reproduce them and reconcile them with the current ones. The
current report does not depend on this package.
"""

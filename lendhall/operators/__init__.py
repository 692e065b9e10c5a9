"""Reports, searches, audits and updates, implemented as functions of a library and its requests."""

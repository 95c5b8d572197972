"""Sources: API response bodies, landed files and executor-side fetching."""

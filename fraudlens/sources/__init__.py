"""Reading and writing feeds, message logs, the store and report outputs."""

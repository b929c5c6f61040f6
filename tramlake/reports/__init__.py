"""Management reports on delay, punctuality and malfunctions."""

"""Compare raw report files with their reruns, and load them with an explicit schema."""

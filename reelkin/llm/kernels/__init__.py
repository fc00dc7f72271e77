"""The NumPy and Arrow steps that run inside tasks, each on a batch of bounded size."""

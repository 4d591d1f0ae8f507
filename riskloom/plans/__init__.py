"""End-to-end plans: the chain from landed bars to published results."""

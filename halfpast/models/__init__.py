"""Model parameters and the NumPy kernels that tasks run on Arrow batches."""

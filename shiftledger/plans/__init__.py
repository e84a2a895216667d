"""Plans: the pipelines of the package as DataFrame-to-DataFrame functions, and runnable jobs."""

"""End-to-end batch jobs that read an input path and write to an output directory."""

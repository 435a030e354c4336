"""End-to-end pipelines that chain the stages and write all outputs."""

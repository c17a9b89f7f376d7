"""The five published reports and the pipelines that refresh their tables."""

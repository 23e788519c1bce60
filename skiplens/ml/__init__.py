"""Skip-risk classifiers at claim, job and line level: training tables, metrics, MLlib models."""

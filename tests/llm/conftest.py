from fixtures import data_dir, odd_dir, small_dir, spark

__all__ = ["data_dir", "odd_dir", "small_dir", "spark"]

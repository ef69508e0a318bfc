"""Data quality checks on the model's inputs. They report issues without modifying the data."""

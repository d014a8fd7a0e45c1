"""Generic DataFrame transformations that are independent of the purchasing domain and robust to data skew."""

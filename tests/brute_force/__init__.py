"""Row-by-row reference implementations of the jobs. They share no logic with the library."""

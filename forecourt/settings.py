"""Marketplace constants and defaults that keep runs reproducible."""

from datetime import datetime

# Jobs never read the system clock. They take the time or year as an argument, with these defaults.
JOB_TIME = datetime(2025, 12, 31)
CURRENT_YEAR = JOB_TIME.year

# Marketplace endpoints and page size.
SEARCH_URL = "https://cars.example/search"
IMAGE_HOST = "img.cars.example"
LINKS_PER_PAGE = 30

# Directory prefix of the image paths in the cars table.
IMAGE_FOLDER = "images/"

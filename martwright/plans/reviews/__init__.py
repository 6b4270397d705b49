"""Select representative reviews for each course and publish them to the review mart."""

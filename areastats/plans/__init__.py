"""The cleaning pipeline, the reports and the whole jobs that compose them."""

"""DataFrame-to-DataFrame analyses. Nothing here collects or prints."""

"""Reports for each domain, implemented as DataFrame transformations over typed records."""

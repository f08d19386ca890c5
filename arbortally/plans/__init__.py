"""Campaign, park and tree analyses, implemented as DataFrame transformations."""

"""DataFrame-to-DataFrame transformations. They write no output tables; ``hirescope.plans`` stores their results."""

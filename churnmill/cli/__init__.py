"""Command-line interface: ``run`` jobs on a namespace, ``show`` a plan's result for an extract, or ``list`` both."""

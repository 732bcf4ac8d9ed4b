"""labflow: histology-lab tracking analytics on Spark.

Stain orders, cassette engravings, bench events and barcode scans are processed as
DataFrames: orders are matched to tissue blocks and expanded into slides, slides are
followed through printing, trays and courier hand-off, and reports count blocks per
location and courier run, technician throughput and tray completeness.
"""

__version__ = "0.1.0"

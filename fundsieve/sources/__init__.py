"""Sources and sinks: feeds, downloads, zipped CSV archives, stage tables and dataset folders."""

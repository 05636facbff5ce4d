"""Sources and sinks: snapshot archives, CSV records, index-page links, exports."""

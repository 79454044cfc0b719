"""Named measures that can be grouped and sliced by any attribute of the mart."""

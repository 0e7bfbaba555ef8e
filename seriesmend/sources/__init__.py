"""Line sources: landed delimited files and their table form."""

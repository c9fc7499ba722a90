"""Models trained on job data: salary and category prediction, role clustering and skill keyword discovery."""

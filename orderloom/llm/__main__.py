"""``python -m orderloom.llm JOB DATA_DIR --target FOLDER`` runs a corpus job and writes its result."""

from orderloom.llm.cli import main

if __name__ == "__main__":
    main()

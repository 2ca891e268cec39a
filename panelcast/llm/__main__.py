from panelcast.cli import main
from panelcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
